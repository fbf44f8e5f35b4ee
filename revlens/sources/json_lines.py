"""Parse landed JSON-lines text into typed records.

A landed line is kept as text in a ``value`` column.  Whether it is a JSON
object and what its fields hold are two questions: an object with a field of
the wrong type is still a record, with that field null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}


def parse_json_objects(value: Column, schema: T.StructType) -> Column:
    """The objects in ``value`` as an array of ``schema``; missing and mistyped fields are null.

    The line is read in brackets: one JSON object makes an array of one, text
    after the object makes the array invalid or longer, and any other value
    makes its element null.
    """
    return F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(schema), _OPTIONS)


def parse_json_lines(
    lines: DataFrame,
    schema: T.StructType,
    value_col: str = "value",
    keep: tuple[str, ...] = (),
    keep_malformed: bool = False,
) -> DataFrame:
    """Turn a DataFrame of JSON text lines into one typed row per record.

    Returns the ``keep`` columns followed by the fields of ``schema``.  Lines
    that are not JSON objects are dropped unless ``keep_malformed`` is set, in
    which case they stay with null fields and a false ``is_record`` column.
    Missing fields parse as null; fields absent from ``schema`` are ignored.
    """
    # The one-element inline is a barrier for predicate pushdown: without it
    # the optimizer substitutes the parse into every pushed-down filter term
    # and parses each line once per term instead of once.
    once = lines.select(*keep, F.inline_outer(F.array(F.struct(parse_json_objects(F.col(value_col), schema).alias("_all")))))
    record = F.get("_all", F.lit(0))
    one = F.coalesce((F.size("_all") == 1) & record.isNotNull(), F.lit(False))
    out = once.select(*keep, *[F.when(one, record.getField(f.name)).alias(f.name) for f in schema.fields], one.alias("is_record"))
    if keep_malformed:
        return out
    return out.where(F.col("is_record")).drop("is_record")
