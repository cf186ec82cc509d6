"""Fixed-width row hashes that let duplicate detection shuffle only 16 bytes per row."""

from pyspark.sql import Column
from pyspark.sql.types import AtomicType, StructType

from viewmere.functions.sql import named_exprs, quoted

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def row_fingerprint(schema: StructType) -> list[Column]:
    """Return a 128-bit hash of the schema's columns, split across the two :data:`FINGERPRINT_COLUMNS`.

    The probability of any collision among a trillion distinct rows is about 1e-15. Spark's hash skips
    nulls, so each column's null flag is hashed as well; nested values are hashed as JSON.
    """
    hash_inputs = []
    for field in schema:
        name = quoted(field.name)
        hash_inputs += [
            f"isnull({name})",
            (
                name
                if isinstance(field.dataType, AtomicType)
                else f"to_json(array({name}))"
            ),
        ]
    return named_exprs(
        **{
            alias: f"xxhash64({', '.join([str(seed), *hash_inputs])})"
            for seed, alias in enumerate(FINGERPRINT_COLUMNS)
        }
    )
