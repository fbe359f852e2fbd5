"""Data Vault entity definitions and record source names."""

from tierhouse.operators.vault import Hub, Link

CRM, ERP, WEB_SHOP = "CRM", "ERP", "WEB_SHOP"

CUSTOMER_HUB = Hub("customer_hash_key", "customer_id")
PRODUCT_HUB = Hub("product_hash_key", "product_id")
ORDER_LINE_LINK = Link(
    "link_order_hash_key", ("order_id",), (CUSTOMER_HUB, PRODUCT_HUB)
)
