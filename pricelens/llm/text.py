"""Column expressions for text that several training-data jobs share."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WHITE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str) -> Column:
    """The lower-cased words between runs of ``separators``; none for NULL."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), separators), "")


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``table`` is called so."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def runs(values: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
    """The bytes of consecutive runs of ``values``, ``counts`` values each."""
    packed, ends = values.tobytes(), np.cumsum(counts) * values.itemsize
    return map(packed.__getitem__, map(slice, (ends - counts * values.itemsize).tolist(), ends.tolist()))


def map_texts(table: DataFrame, sources: list[str], keep: list[str], added: str,
              prepare: Callable[[], Callable[..., dict[str, list]]], block_bytes: int = 4_000_000) -> DataFrame:
    """``table``'s ``keep`` columns with the ``added`` ones, made by Python from the columns ``sources``.

    ``added`` is a schema string. ``prepare`` runs once in every task and
    returns the function that turns one list of values for each source into
    lists by name. The last source holds texts or bytes: a call gets rows of
    about ``block_bytes`` of them together, or one longer row.
    """
    kept = [c for c in keep if c not in StructType.fromDDL(added).names]
    schema = StructType([*table.select(*[table[f"`{c}`"] for c in kept]).schema, *StructType.fromDDL(added)])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = prepare()
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_pylist()
            start, held = 0, 0
            for i, size in enumerate([*sizes, block_bytes]):
                held += size
                if i > start and held > block_bytes or i == len(sizes):
                    part = batch.slice(start, i - start)
                    made = make(*[column.to_pylist() for column in part.columns[len(kept):]])
                    if part.num_rows:
                        yield pa.RecordBatch.from_arrays(
                            [*part.columns[:len(kept)], *[pa.array(made[f.name], kinds[f.name]) for f in new]],
                            names=schema.names)
                    start, held = i, size

    new = StructType.fromDDL(added).fields
    kinds = {f.name: to_arrow_type(f.dataType) for f in new}
    columns = [table[f"`{c}`"] for c in kept]
    return table.select(*columns, *[table[f"`{c}`"].alias(f"__{i}") for i, c in enumerate(sources)]).mapInArrow(convert, schema)
