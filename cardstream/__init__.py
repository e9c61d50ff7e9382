"""Payment-transaction analytics on Spark: decoding, routing, windowed
averages and coupon pairing over a topic of JSON card-payment messages, as
DataFrame plans for batch tables and Structured Streaming."""
