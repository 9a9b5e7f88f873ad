SELECT id, name, email, address, phone, min(seq) OVER same_id AS first_seq, max(seq) OVER same_id AS last_seq,
    count(*) OVER same_id AS records
FROM shop_customers WHERE id IS NOT NULL
WINDOW same_id AS (PARTITION BY id) QUALIFY seq = last_seq
