"""Reference codes from the order system and their display labels in the warehouse."""

ONLINE = "ONLINE"
OFFLINE = "OFFLINE"
CHANNELS = (ONLINE, OFFLINE)

# Order statuses in key order, with their descriptions. Refunds are excluded from sales, not subtracted.
ORDER_STATUSES = {
    "CREATED": "Not yet paid",
    "PAID": "Paid, not yet delivered",
    "FULFILLED": "Delivered or carried out",
    "CANCELLED": "Cancelled",
    "REFUNDED": "Delivered, then refunded",
}
SALE_STATUSES = ("PAID", "FULFILLED")

PAYMENT_STATUSES = ("PENDING", "PAID", "FAILED", "REFUNDED")
SHIPMENT_STATUSES = ("READY", "SHIPPED", "DELIVERED", "CANCELLED")
PRODUCT_STATUSES = ("A", "I")

# Codes with their display names.
CUSTOMER_STATUSES = {"A": "Active", "I": "Deregistered"}
PAYMENT_METHODS = {
    "CARD": "Card",
    "CASH": "Cash",
    "GATEWAY": "Gateway",
    "TRANSFER": "Transfer",
}
TRAFFIC_SOURCES = {
    "ads": "Social ads",
    "direct": "Direct / newsletter",
    "organic": "Organic search",
    "referral": "Referral",
}
UNKNOWN_TRAFFIC = "unknown"

# NPS score range and the inclusive promoter and detractor thresholds.
SCORE_RANGE = (0, 10)
PROMOTER_MIN_SCORE = 9
DETRACTOR_MAX_SCORE = 6
