"""Table definitions and schema validation for stored data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)

# Source types that can be cast losslessly to each declared type.
_SAFE_UPCAST_SOURCES = {
    INT: (ByteType(), ShortType()),
    BIGINT: (ByteType(), ShortType(), INT),
    DOUBLE: (ByteType(), ShortType(), INT, FloatType()),
    TIMESTAMP: (TimestampType(),),
    STRING: (ByteType(), ShortType(), INT, BIGINT),
}


class SchemaError(ValueError):
    """Raised when stored data does not match the declared table schema."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


@dataclass(frozen=True)
class Table:
    """A table definition: its name, schema and unique ``key``.

    ``partition_by`` is a non-null string column used for directory partitioning. For tables updated by key,
    ``bucket_by`` is the bucketing column; a typical change should affect only a few of its values.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    bucket_by: str | None = None

    @classmethod
    def like(cls, df: DataFrame, name: str) -> Table:
        """Create a table definition from the schema of ``df``."""
        return cls(
            name, columns(**{field.name.lower(): field.dataType for field in df.schema})
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def types(self) -> dict[str, DataType]:
        return {field.name: field.dataType for field in self.schema}

    def path(self, data_dir: str) -> str:
        """Return the table's Parquet path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def only(self, *column_names: str) -> Table:
        """Return a table definition projected to the given columns."""
        return Table(
            self.name, StructType([self.schema[name] for name in column_names])
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns of ``df``, raising ``SchemaError`` if any is missing or incompatible.

        Types commonly returned by databases are accepted, such as an integer for a string or a decimal for a double.
        ``MONEY`` columns stored with more digits than declared keep their original precision and scale.
        """
        actual_types = {field.name.lower(): field.dataType for field in df.schema}
        errors = [
            f"{name} must be {dtype.simpleString()} but is "
            + (actual_types[name].simpleString() if name in actual_types else "missing")
            for name, dtype in self.types.items()
            if not _is_compatible_type(actual_types.get(name), dtype)
            and not _exceeds_money_precision(actual_types.get(name), dtype)
        ]
        if errors:
            raise SchemaError(f"Not a valid {self.name} table: {'; '.join(errors)}.")
        target_types = self.types | {
            name: actual_types[name]
            for name, dtype in self.types.items()
            if _exceeds_money_precision(actual_types[name], dtype)
        }
        if df.columns == self.columns and actual_types == target_types:
            return df
        return df.select(
            *[
                F.col(name).cast(dtype).alias(name)
                for name, dtype in target_types.items()
            ]
        )


def _is_compatible_type(actual: DataType | None, declared: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= declared.precision - declared.scale
        )
        return integer_digits_fit and actual.scale <= declared.scale
    if isinstance(actual, DecimalType):
        return declared == DOUBLE or (declared == STRING and actual.scale == 0)
    return actual == declared or actual in _SAFE_UPCAST_SOURCES.get(declared, ())


def _exceeds_money_precision(actual: DataType | None, declared: DataType) -> bool:
    return (
        declared == MONEY
        and isinstance(actual, DecimalType)
        and not _is_compatible_type(actual, declared)
    )
