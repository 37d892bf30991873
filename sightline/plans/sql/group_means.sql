SELECT Product, avg(Age) AS Age, avg(Education) AS Education, avg(Usage) AS Usage,
       avg(Fitness) AS Fitness, avg(Income) AS Income, avg(Miles) AS Miles
FROM fitness_survey GROUP BY Product
