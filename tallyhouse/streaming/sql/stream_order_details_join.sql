-- The entries of an order and of its details that lie within a week of each other.
SELECT ordernumber, productcode, orderdate, customernumber, quantityordered, priceeach,
       heads.update_timestamp AS order_time, lines.update_timestamp AS detail_time
FROM (SELECT DISTINCT * FROM src_orders WHERE update_timestamp = create_timestamp) AS heads
JOIN (SELECT DISTINCT * FROM src_orderdetails WHERE update_timestamp = create_timestamp) AS lines
    USING (ordernumber)
WHERE abs(epoch_us(order_time) - epoch_us(detail_time)) <= 168 * 3600 * 1000000::BIGINT
