"""CSV file layouts for the four sales sources."""

from dataclasses import dataclass

from pyspark.sql.types import StructField, StructType

from tillhouse.sources.tables import ORDER_LINE_SCHEMA, SCHEMAS


@dataclass(frozen=True)
class Layout:
    """A source's separator and header, and the warehouse schema that the header fields map to."""

    separator: str
    header: tuple[str, ...]
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    @property
    def file_schema(self) -> StructType:
        """The source file schema, pairing header names with the declared types."""
        fields = zip(self.header, StructType.fromDDL(self.schema), strict=True)
        return StructType([StructField(name, field.dataType) for name, field in fields])


# The separators and header names that the source systems write.
LAYOUTS = {
    "transactions": Layout(
        ",",
        ("TransactionNo", "Date", "ProductNo", "CustomerNo", "Quantity", "Price"),
        ORDER_LINE_SCHEMA,
    ),
    "products": Layout(",", ("ProductNo", "ProductName"), SCHEMAS["raw_products"]),
    "customers": Layout(
        ";",
        ("CustomerNo", "FirstName", "LastName", "Email", "CountryID"),
        SCHEMAS["raw_customers"],
    ),
    "countries": Layout(";", ("CountryID", "CountryName"), SCHEMAS["raw_countries"]),
}
