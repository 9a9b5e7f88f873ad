SELECT row_number() OVER (ORDER BY min(seq)) AS pos, reason, count(*) AS total_returns,
    sum(refund)::DOUBLE AS total_refund_amount
FROM shop_returns WHERE refund IS NOT NULL GROUP BY reason
