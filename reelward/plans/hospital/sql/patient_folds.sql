-- The folds of every discharged patient.
SELECT DISTINCT patient_id, (h % 10)::INT AS fold10, (h % 5)::INT AS fold5
FROM (SELECT patient_id, ('0x' || md5('7:' || patient_id)[:8])::BIGINT AS h FROM discharges)
WHERE patient_id IS NOT NULL
