WITH m AS (SELECT median(Age::DOUBLE) AS med_age, median(Income::DOUBLE) AS med_income,
                  median(Miles::DOUBLE) AS med_miles FROM fitness_survey)
SELECT Product, coalesce(Age::DOUBLE, m.med_age) AS Age, coalesce(Gender, 'Unknown') AS Gender, Education,
       coalesce(MaritalStatus, 'Unknown') AS MaritalStatus, Usage, Fitness,
       coalesce(Income::DOUBLE, m.med_income) AS Income, coalesce(Miles::DOUBLE, m.med_miles) AS Miles
FROM fitness_survey, m
