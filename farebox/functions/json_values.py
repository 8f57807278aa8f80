"""Strict parsing of values from untrusted JSON, and options for writing JSON losslessly.

``from_json`` is strict about integers but lenient elsewhere: it coerces any value to a string on
request, parses quoted "NaN" as a number and accepts partial dates. These functions add the missing
checks. A value of the wrong type returns null and never raises an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# Spark's defaults would drop null fields and truncate timestamps to milliseconds.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

# An ISO 8601 date with an optional time of day, which may include a UTC offset.
_ISO_TIME = (
    r"^\d{4}-\d\d-\d\d"
    r"([T ]\d\d(:\d\d(:\d\d([.,]\d+)?)?)?(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)?)?\z"
)
_BEFORE_OFFSET = r"^.{10}[^Z+-]*"


def text(variant: str) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.expr(
        f"if(schema_of_variant({variant}) = 'STRING', CAST({variant} AS STRING), NULL)"
    )


def finite(double: str) -> Column:
    """Replace NaN and infinite doubles with null."""
    return F.expr(f"if(abs({double}) < double('Infinity'), {double}, NULL)")


def iso_time(string: str) -> Column:
    """Parse ISO 8601 text as ``timestamp_ntz``, ignoring any offset. A date alone is midnight."""
    # The cast already ignores offsets; only the less common formats need normalizing.
    normalized = f"replace(regexp_extract({string}, r'{_BEFORE_OFFSET}', 0), ',', '.')"
    parsed = f"coalesce(try_cast({string} AS TIMESTAMP_NTZ), try_cast({normalized} AS TIMESTAMP_NTZ))"
    return F.expr(f"if({string} RLIKE r'{_ISO_TIME}', {parsed}, NULL)")
