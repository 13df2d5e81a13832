"""Schema evolution: union tables whose columns were added, dropped, renamed or widened over time.

Parquet schema merging only handles added columns: it treats a renamed column as a new one and fails on a widened
type. Each table is therefore read with the schema it was written with, then projected onto a common schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pawledger.functions.columns import exactly_named
from pawledger.operators.groups import stack
from pawledger.sources.schemas import SchemaError

# Precision in decimal digits: the maximum for each integer type, and what each floating-point type preserves.
INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
FLOATING_DIGITS = {FloatType(): 7, DoubleType(): 15}
MAX_DECIMAL_DIGITS = 38


@dataclass(frozen=True)
class Layout:
    """Declared columns and renames to apply when reading historical data. Names are matched case-insensitively.

    Attributes:
        columns: DDL of the required columns, e.g. ``"animal_id bigint"``. They are present even if no table has them.
        renamed: Mapping from old to new column name. Renames may be chained.
    """

    columns: str = ""
    renamed: Mapping[str, str] = field(default_factory=dict)

    def common_schema(self, schemas: Sequence[StructType]) -> StructType:
        """Merge ``schemas``: declared columns first, then the rest with their latest names and losslessly widened types.

        Raises ``SchemaError`` if a column has no lossless common type, or is declared narrower than it is stored.
        """
        declared_fields = (
            {
                struct_field.name.lower(): struct_field
                for struct_field in StructType.fromDDL(self.columns)
            }
            if self.columns
            else {}
        )
        merged_fields = dict(declared_fields)
        for schema in schemas:
            for name, stored_field in zip(self._current_names(schema), schema):
                current_type = merged_fields.get(name.lower(), stored_field).dataType
                widened_type = find_lossless_common_type(
                    current_type, stored_field.dataType
                )
                if widened_type is None or (
                    name.lower() in declared_fields and widened_type != current_type
                ):
                    conflicting_types = f"{stored_field.dataType.simpleString()} and as {current_type.simpleString()}"
                    raise SchemaError(
                        f"Reading {name} both as {conflicting_types} would lose values."
                    )
                merged_fields[name.lower()] = declared_fields.get(
                    name.lower(), StructField(name, widened_type)
                )
        return StructType(list(merged_fields.values()))

    def as_one_table(self, dfs: Sequence[DataFrame]) -> DataFrame:
        """Union ``dfs``, given oldest first, under their ``common_schema``. Missing columns are filled with nulls."""
        target_schema = self.common_schema([df.schema for df in dfs])

        def conform_to_schema(df: DataFrame) -> DataFrame:
            source_cols = dict(
                zip(
                    map(str.lower, self._current_names(df.schema)),
                    map(exactly_named, df.columns),
                )
            )
            columns = (
                source_cols.get(target.name.lower(), F.lit(None))
                .cast(target.dataType)
                .alias(target.name)
                for target in target_schema
            )
            return df.select(*columns)

        return stack(*map(conform_to_schema, dfs))

    def _current_names(self, schema: StructType) -> list[str]:
        def resolve_name(name: str) -> str:
            remaining_renames = {
                old_name.lower(): new_name
                for old_name, new_name in self.renamed.items()
            }
            while name.lower() in remaining_renames:
                name = remaining_renames.pop(name.lower())
            return name

        names = [resolve_name(name) for name in schema.names]
        if len({name.lower() for name in names}) < len(names):
            raise SchemaError(
                f"Two of the columns {', '.join(schema.names)} would get the same name."
            )
        return names


def find_lossless_common_type(left: DataType, right: DataType) -> DataType | None:
    """Return the narrowest type that both types can be cast to without loss, or ``None`` if there is none."""
    dtypes = {left, right} - {NullType()}
    if len(dtypes) < 2:
        return dtypes.pop() if dtypes else left
    if dtypes == {DateType(), TimestampNTZType()}:
        return TimestampNTZType()
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        element_type = find_lossless_common_type(left.elementType, right.elementType)
        return element_type and ArrayType(element_type)
    digits = INTEGER_DIGITS | FLOATING_DIGITS
    if dtypes <= digits.keys():
        candidates = (
            INTEGER_DIGITS if dtypes <= INTEGER_DIGITS.keys() else FLOATING_DIGITS
        )
        return next(
            (
                dtype
                for dtype, max_digits in candidates.items()
                if max_digits >= max(digits[left], digits[right])
            ),
            None,
        )
    decimal_types = [
        DecimalType(INTEGER_DIGITS[dtype]) if dtype in INTEGER_DIGITS else dtype
        for dtype in dtypes
    ]
    if all(isinstance(dtype, DecimalType) for dtype in decimal_types):
        scale = max(dtype.scale for dtype in decimal_types)
        precision = scale + max(
            dtype.precision - dtype.scale for dtype in decimal_types
        )
        return (
            DecimalType(precision, scale) if precision <= MAX_DECIMAL_DIGITS else None
        )
    return None
