"""Read full exports and change feeds with explicit schemas from any Hadoop file system."""

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from balcao.storage.files import Folder

# File name prefixes for the current load and for the next load, when both are in the same folder.
EXPORT_PREFIX = "raw_"
NEXT_EXPORT_PREFIX = "later_"

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_TIME = TimestampNTZType()


class SourceError(Exception):
    """Raised when a source is missing or does not match its declared schema."""


@dataclass(frozen=True, eq=False)
class Source:
    """A source dataset stored as the file or folder ``<name>.parquet``. Its ``key`` may have duplicates or nulls.

    ``portuguese`` is the same dataset with Portuguese file and column names, used as a fallback if this one is missing.
    """

    name: str
    key: tuple[str, ...]
    schema: StructType
    portuguese: "Source | None" = None

    @property
    def file_name(self) -> str:
        """The name of the dataset's file or folder."""
        return f"{self.name}.parquet"

    def under(self, prefix: str) -> "Source":
        """Return this source with the default file name prefix replaced by ``prefix``."""
        if prefix == EXPORT_PREFIX:
            return self
        return replace(
            self, name=prefix + self.name.removeprefix(EXPORT_PREFIX), portuguese=None
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the declared columns. Raise ``SourceError`` for a missing file, missing column or type mismatch."""
        path = f"{folder}/{self.file_name}"
        try:
            df = spark.read.parquet(path)
        except AnalysisException as error:
            if self.portuguese and Folder(spark, folder).has(self.portuguese.file_name):
                return self.portuguese.read(spark, folder).toDF(*self.schema.names)
            raise SourceError(f"cannot read {path}: {error.getCondition()}") from error
        actual_types = {field.name: field.dataType for field in df.schema}
        if mismatches := [
            mismatch
            for field in self.schema
            if (
                mismatch := _describe_type_mismatch(field, actual_types.get(field.name))
            )
        ]:
            raise SourceError(f"{path}: {'; '.join(mismatches)}")
        return (
            df
            if df.schema == self.schema
            else spark.read.schema(self.schema).parquet(path)
        )

    def stream(
        self, spark: SparkSession, folder: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream files from ``<folder>/<name>.parquet``, reading at most ``max_files`` per micro-batch."""
        options = {"maxFilesPerTrigger": max_files} if max_files else {}
        return (
            spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(f"{folder}/{self.file_name}")
        )


def _describe_type_mismatch(
    field: StructField, actual_type: DataType | None
) -> str | None:
    if actual_type is None:
        return f"column {field.name} is missing"
    # TimestampType is also accepted for TimestampNTZType columns: values are read as UTC wall-clock times.
    if actual_type == field.dataType or (actual_type, field.dataType) == (
        TimestampType(),
        _TIME,
    ):
        return None
    return f"column {field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _define_export(
    name: str,
    portuguese_name: str,
    key: tuple[str, ...],
    **columns: tuple[str, DataType],
) -> Source:
    """Define an export source from each column's Portuguese name and data type."""
    portuguese = Source(
        portuguese_name,
        tuple(columns[column][0] for column in key),
        _build_schema(**dict(columns.values())),
    )
    return Source(
        name,
        key,
        _build_schema(
            **{column: data_type for column, (_, data_type) in columns.items()}
        ),
        portuguese,
    )


def _define_feed(name: str, export: Source) -> Source:
    """Define an export's change feed: full row versions, with ``record_id`` and ``received_at`` added at ingestion."""
    return Source(
        name,
        export.key,
        StructType(
            [*_build_schema(record_id=_WHOLE, received_at=_TIME), *export.schema]
        ),
    )


RAW_SALES = _define_export(
    "raw_sales",
    "vendas",
    ("sale_id",),
    sale_id=("id_venda", _TEXT),
    sold_at=("data_venda", _TIME),
    customer_id=("id_cliente", _TEXT),
    product_id=("id_produto", _TEXT),
    channel=("canal_venda", _TEXT),
    quantity=("quantidade", _WHOLE),
    unit_price=("preco_unitario", _REAL),
)
RAW_PRODUCTS = _define_export(
    "raw_products",
    "produtos",
    ("product_id",),
    product_id=("id_produto", _TEXT),
    product_name=("nome_produto", _TEXT),
    category=("categoria", _TEXT),
    brand=("marca", _TEXT),
    current_price=("preco_atual", _REAL),
    created_at=("data_criacao", _TIME),
)
RAW_CUSTOMERS = _define_export(
    "raw_customers",
    "clientes",
    ("customer_id",),
    customer_id=("id_cliente", _TEXT),
    customer_name=("nome_cliente", _TEXT),
    state=("estado", _TEXT),
    country=("pais", _TEXT),
    registered_at=("data_cadastro", _TIME),
)
RAW_QUOTES = _define_export(
    "raw_competitor_prices",
    "preco_competidores",
    ("product_id", "competitor"),
    product_id=("id_produto", _TEXT),
    competitor=("nome_concorrente", _TEXT),
    competitor_price=("preco_concorrente", _REAL),
    collected_at=("data_coleta", _TEXT),
)
EXPORTS = (RAW_SALES, RAW_PRODUCTS, RAW_CUSTOMERS, RAW_QUOTES)

SALES_FEED = _define_feed("sales_feed", RAW_SALES)
PRODUCT_FEED = _define_feed("product_feed", RAW_PRODUCTS)
CUSTOMER_FEED = _define_feed("customer_feed", RAW_CUSTOMERS)
