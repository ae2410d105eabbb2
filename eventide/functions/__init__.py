"""Column expressions shared by the jobs; all evaluate inside the JVM."""

from eventide.functions.strings import (
    register_string_hash_code,
    java_split,
    strict_bigint,
    string_hash_code,
    utf16_length,
)

__all__ = [
    "java_split",
    "register_string_hash_code",
    "strict_bigint",
    "string_hash_code",
    "utf16_length",
]
