SELECT reason, count(*) AS total_returns, sum(refund)::DOUBLE AS total_refund_amount, min(seq) AS first_seq
FROM shop_returns WHERE refund IS NOT NULL GROUP BY reason
