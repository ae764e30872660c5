-- Hospital visits with sensitive columns replaced by SHA-256 digests.
SELECT sha256(CAST(visit_id AS VARCHAR)) AS visit_id, sha256(CAST(user_id AS VARCHAR)) AS user_id, visit_date, admitted_at,
         sha256(provider) AS provider, department, diagnosis_codes, hospital_cost, sha256(record_number) AS record_number,
         insurance_covered, notes
  FROM hospital_visits
