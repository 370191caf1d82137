"""Column expressions shared by the jobs; all are Spark built-ins, evaluated in the JVM."""

from repolake.functions.columns import (
    int32, null_safe_differs, owner_organization, request_name, utc_date, utc_timestamp,
)

__all__ = [
    "int32", "utc_date", "owner_organization", "request_name", "utc_timestamp", "null_safe_differs",
    
]
