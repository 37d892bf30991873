WITH c AS (SELECT MaritalStatus, Product, count(*) AS count FROM fitness_survey
           WHERE MaritalStatus IS NOT NULL AND Product IS NOT NULL GROUP BY ALL)
SELECT MaritalStatus, Product, count,
       CAST(row_number() OVER (ORDER BY count DESC, MaritalStatus, Product) AS INTEGER) AS rank
FROM c
