"""The star schema: an order-line fact table and its five dimensions."""
