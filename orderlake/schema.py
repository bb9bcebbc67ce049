"""The order event schema and the table schemas derived from it."""

from collections.abc import Iterable
from typing import NamedTuple

# CSV headers that cannot be derived by replacing underscores in the JSON name with spaces.
HEADER_OVERRIDES = {
    "Days_for_shipping_real": "Days for shipping (real)",
    "Days_for_shipment_scheduled": "Days for shipment (scheduled)",
    "Late_delivery_risk": "Late_delivery_risk",
    "Order_Date": "order date (DateOrders)",
    "Shipping_Date": "shipping date (DateOrders)",
}


class Field(NamedTuple):
    """An order event field, defined by its JSON name and Spark SQL type."""

    json_name: str
    type: str

    @property
    def column(self) -> str:
        return self.json_name.lower()

    @property
    def header(self) -> str:
        return HEADER_OVERRIDES.get(self.json_name, self.json_name.replace("_", " "))


# The wire format of an order line: its 53 fields, in the column order of a standard export.
ORDER_FIELDS = (
    Field("Type", "string"),
    Field("Days_for_shipping_real", "int"),
    Field("Days_for_shipment_scheduled", "int"),
    Field("Benefit_per_order", "float"),
    Field("Sales_per_customer", "float"),
    Field("Delivery_Status", "string"),
    Field("Late_delivery_risk", "int"),
    Field("Category_Id", "bigint"),
    Field("Category_Name", "string"),
    Field("Customer_City", "string"),
    Field("Customer_Country", "string"),
    Field("Customer_Email", "string"),
    Field("Customer_Fname", "string"),
    Field("Customer_Id", "bigint"),
    Field("Customer_Lname", "string"),
    Field("Customer_Password", "string"),
    Field("Customer_Segment", "string"),
    Field("Customer_State", "string"),
    Field("Customer_Street", "string"),
    Field("Customer_Zipcode", "string"),
    Field("Department_Id", "bigint"),
    Field("Department_Name", "string"),
    Field("Latitude", "float"),
    Field("Longitude", "float"),
    Field("Market", "string"),
    Field("Order_City", "string"),
    Field("Order_Country", "string"),
    Field("Order_Customer_Id", "bigint"),
    Field("Order_Date", "date"),
    Field("Order_Id", "bigint"),
    Field("Order_Item_Cardprod_Id", "bigint"),
    Field("Order_Item_Discount", "float"),
    Field("Order_Item_Discount_Rate", "float"),
    Field("Order_Item_Id", "bigint"),
    Field("Order_Item_Product_Price", "float"),
    Field("Order_Item_Profit_Ratio", "float"),
    Field("Order_Item_Quantity", "int"),
    Field("Sales", "float"),
    Field("Order_Item_Total", "float"),
    Field("Order_Profit_Per_Order", "float"),
    Field("Order_Region", "string"),
    Field("Order_State", "string"),
    Field("Order_Status", "string"),
    Field("Order_Zipcode", "string"),
    Field("Product_Card_Id", "bigint"),
    Field("Product_Category_Id", "bigint"),
    Field("Product_Description", "string"),
    Field("Product_Image", "string"),
    Field("Product_Name", "string"),
    Field("Product_Price", "float"),
    Field("Product_Status", "string"),
    Field("Shipping_Date", "date"),
    Field("Shipping_Mode", "string"),
)

# Metadata fields added to each order line when it is published.
EVENT_METADATA_FIELDS = (Field("Event_id", "string"), Field("Event_time", "timestamp"))

EVENT_FIELDS = EVENT_METADATA_FIELDS + ORDER_FIELDS

ORDER_COLUMNS = tuple(field.column for field in ORDER_FIELDS)
EVENT_COLUMNS = tuple(field.column for field in EVENT_FIELDS)
LINE_COLUMNS = (*EVENT_COLUMNS, "ingestion_time")
DATE_PARTITION_COLUMNS = ("year", "month", "day")
CATEGORY_COLUMNS = ("customer_segment", "market", "shipping_mode")
PII_COLUMNS = (
    "customer_email",
    "customer_fname",
    "customer_lname",
    "customer_password",
    "customer_street",
)


def group_fields_by_type(fields: Iterable[Field]) -> dict[str, list[Field]]:
    """Group fields by Spark SQL type, preserving input order."""
    groups: dict[str, list[Field]] = {}
    for field in fields:
        groups.setdefault(field.type, []).append(field)
    return groups


def _ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.column} {field.type}" for field in fields)


RECORD_SCHEMA = "file_name string, record_no bigint, record_bytes binary"
MESSAGE_SCHEMA = "topic_partition int, topic_offset bigint, message_time timestamp, message_key binary, message_value binary"
LINE_SCHEMA = f"{_ddl(EVENT_FIELDS)}, ingestion_time timestamp"
SILVER_SCHEMA = f"{LINE_SCHEMA}, year int, month int, day int"
BRONZE_SCHEMA = f"topic_partition int, topic_offset bigint, {SILVER_SCHEMA}"
