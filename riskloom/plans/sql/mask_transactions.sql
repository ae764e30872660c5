-- Card transactions with sensitive columns replaced by SHA-256 digests.
SELECT sha256(transaction_id) AS transaction_id, sha256(CAST(user_id AS VARCHAR)) AS user_id, txn_at, ingested_at, amount,
         currency, is_fraud, merchant, merchant_category, channel, sha256(card_number) AS card_number, description
  FROM card_transactions
