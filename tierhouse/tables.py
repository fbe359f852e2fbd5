"""Names of all tables and views that the jobs create. A reset drops exactly these."""

from enum import StrEnum, auto

SALES_VIEW = "v_serving_sales_performance"


class Table(StrEnum):
    """Warehouse tables. Each table's catalog name is its member name in lowercase."""

    EXPORT_CUSTOMERS = auto()
    EXPORT_PRODUCTS = auto()
    EXPORT_ORDERS = auto()

    BRONZE_CUSTOMERS = auto()
    BRONZE_PRODUCTS = auto()
    BRONZE_ORDERS = auto()
    REJECTED_CUSTOMER_RECORDS = auto()
    REJECTED_ORDER_RECORDS = auto()

    SILVER_DIM_CUSTOMERS = auto()
    SILVER_DIM_PRODUCTS = auto()
    SILVER_FACT_SALES = auto()
    QUARANTINE_ORDER_LINES = auto()

    SILVER_FACT_SALES_LIVE = auto()
    SILVER_UNIQUE_ORDERS = auto()
    SILVER_HELD_ORDERS = auto()
    SILVER_CUSTOMER_ARRIVALS = auto()
    SILVER_DIM_CUSTOMERS_LIVE = auto()
    SILVER_DIM_CUSTOMERS_INFERRED = auto()
    SILVER_PRODUCT_PRICES = auto()

    SILVER_DIM_CUSTOMERS_TYPE0 = auto()
    SILVER_DIM_CUSTOMERS_TYPE1 = auto()
    SILVER_DIM_CUSTOMERS_TYPE2 = auto()
    SILVER_DIM_CUSTOMERS_TYPE3 = auto()
    SILVER_CUSTOMER_BATCHES = auto()
    SILVER_CUSTOMER_CITIES = auto()
    SILVER_CUSTOMER_HISTORY = auto()
    SILVER_CUSTOMER_LIFECYCLE = auto()
    SILVER_PRODUCT_HISTORY = auto()
    SILVER_CUSTOMER_EDITS = auto()
    SILVER_CUSTOMER_EDIT_HISTORY = auto()
    SILVER_CUSTOMER_RECORDS = auto()
    SILVER_CUSTOMER_HISTORY_LIVE = auto()
    SILVER_LEGACY_HISTORY = auto()
    SILVER_LEGACY_HISTORY_REPAIRED = auto()
    QUARANTINE_LEGACY_HISTORY = auto()

    HUB_CUSTOMER = auto()
    HUB_PRODUCT = auto()
    LINK_ORDER = auto()
    SAT_CUSTOMER_DETAILS = auto()
    SAT_PRODUCT_DETAILS = auto()
    SAT_LINK_ORDER_DETAILS = auto()
    HUB_CUSTOMER_LIVE = auto()
    HUB_PRODUCT_LIVE = auto()
    LINK_ORDER_LIVE = auto()
    SAT_CUSTOMER_HISTORY = auto()
    SAT_CUSTOMER_STATUS = auto()
    SAT_PRODUCT_HISTORY = auto()
    SAT_LINK_ORDER_HISTORY = auto()
    PIT_CUSTOMER = auto()
    LINK_SAME_AS_CUSTOMER = auto()

    GOLD_PRICED_LINES = auto()
    GOLD_DAILY_REVENUE = auto()
    GOLD_REVENUE_CUBE = auto()
    GOLD_DAILY_TREND = auto()
    GOLD_TOP_PRODUCTS = auto()
    GOLD_CUSTOMER_VALUE = auto()
    GOLD_COHORT_RETENTION = auto()
    GOLD_BUYER_SKETCHES = auto()
