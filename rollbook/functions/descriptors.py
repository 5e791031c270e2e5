"""Parse descriptors: coded values formatted as ``uri://<host>/<Type>#<code>`` or a bare code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAMESPACE_PATTERN = r"^(uri://[^/#]+/)[^#]+#"


def code_of(descriptor: Column | str) -> Column:
    """Extract the code after the first ``#``. Bare codes are returned unchanged."""
    return F.regexp_replace(descriptor, _NAMESPACE_PATTERN, "")


def extract_namespace(descriptor: Column | str, default: str) -> Column:
    """Extract ``uri://<host>/``, or return ``default`` for a bare code. Nulls are preserved."""
    namespace = F.regexp_extract(descriptor, _NAMESPACE_PATTERN, 1)
    return F.when(namespace == "", default).otherwise(namespace)


def distinct_codes(descriptors: Column | str) -> Column:
    """Return the distinct codes in an array of descriptors, ignoring namespaces."""
    return F.array_distinct(F.transform(descriptors, code_of))
