SELECT min(order_purchase_timestamp) AS earliest, max(order_purchase_timestamp) AS latest,
       (epoch_us(latest) - epoch_us(earliest)) // 86400000000 AS span_days,
       span_days / 30.4::DOUBLE AS span_months
FROM market_orders
