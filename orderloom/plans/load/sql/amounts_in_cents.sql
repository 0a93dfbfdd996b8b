SELECT order_id, usd_amount, round(usd, 2)::DOUBLE AS usd_rounded FROM facts
