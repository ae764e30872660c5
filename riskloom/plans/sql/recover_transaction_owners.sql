-- Payers of transactions that name no known user, found through the card used.
WITH payers AS (
  SELECT t.card_number, COUNT(DISTINCT t.user_id) AS n, MIN(t.user_id) AS payer
  FROM card_transactions t JOIN user_profiles u ON u.user_id = t.user_id
  WHERE t.card_number IS NOT NULL GROUP BY 1
)
SELECT t.transaction_id, t.user_id, t.card_number, t.amount,
       CASE WHEN t.card_number IS NULL THEN 'no_card' WHEN p.n IS NULL THEN 'unseen_card'
            WHEN p.n > 1 THEN 'shared_card' ELSE 'recovered' END AS outcome,
       CASE WHEN p.n = 1 THEN p.payer END AS owner_user_id
FROM card_transactions t
LEFT JOIN user_profiles u ON u.user_id = t.user_id
LEFT JOIN payers p ON p.card_number = t.card_number
WHERE u.user_id IS NULL
