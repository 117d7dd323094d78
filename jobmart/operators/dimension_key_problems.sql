-- Dimension key problems: NULL keys, repeated keys and repeated lookup labels.
SELECT 'dim_cities' AS table_name, 'citykey' AS column_name, 'null key' AS problem,
       CAST(NULL AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM dim_cities WHERE citykey IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'dim_cities', 'citykey', 'repeated key', CAST(citykey AS VARCHAR), COUNT(*)
FROM dim_cities WHERE citykey IS NOT NULL GROUP BY citykey HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_cities', 'cityname', 'repeated label', CAST(cityname AS VARCHAR), COUNT(*)
FROM dim_cities WHERE cityname IS NOT NULL GROUP BY cityname HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_states' AS table_name, 'statekey' AS column_name, 'null key' AS problem,
       CAST(NULL AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM dim_states WHERE statekey IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'dim_states', 'statekey', 'repeated key', CAST(statekey AS VARCHAR), COUNT(*)
FROM dim_states WHERE statekey IS NOT NULL GROUP BY statekey HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_states', 'stateabbrev', 'repeated label', CAST(stateabbrev AS VARCHAR), COUNT(*)
FROM dim_states WHERE stateabbrev IS NOT NULL GROUP BY stateabbrev HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_size' AS table_name, 'sizekey' AS column_name, 'null key' AS problem,
       CAST(NULL AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM dim_size WHERE sizekey IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'dim_size', 'sizekey', 'repeated key', CAST(sizekey AS VARCHAR), COUNT(*)
FROM dim_size WHERE sizekey IS NOT NULL GROUP BY sizekey HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_size', 'size', 'repeated label', CAST(size AS VARCHAR), COUNT(*)
FROM dim_size WHERE size IS NOT NULL GROUP BY size HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_type' AS table_name, 'typekey' AS column_name, 'null key' AS problem,
       CAST(NULL AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM dim_type WHERE typekey IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'dim_type', 'typekey', 'repeated key', CAST(typekey AS VARCHAR), COUNT(*)
FROM dim_type WHERE typekey IS NOT NULL GROUP BY typekey HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_type', 'type', 'repeated label', CAST(type AS VARCHAR), COUNT(*)
FROM dim_type WHERE type IS NOT NULL GROUP BY type HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_revenue' AS table_name, 'revenuekey' AS column_name, 'null key' AS problem,
       CAST(NULL AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM dim_revenue WHERE revenuekey IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'dim_revenue', 'revenuekey', 'repeated key', CAST(revenuekey AS VARCHAR), COUNT(*)
FROM dim_revenue WHERE revenuekey IS NOT NULL GROUP BY revenuekey HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_revenue', 'revenue', 'repeated label', CAST(revenue AS VARCHAR), COUNT(*)
FROM dim_revenue WHERE revenue IS NOT NULL GROUP BY revenue HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_sector' AS table_name, 'sectorkey' AS column_name, 'null key' AS problem,
       CAST(NULL AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM dim_sector WHERE sectorkey IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'dim_sector', 'sectorkey', 'repeated key', CAST(sectorkey AS VARCHAR), COUNT(*)
FROM dim_sector WHERE sectorkey IS NOT NULL GROUP BY sectorkey HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_sector', 'sector', 'repeated label', CAST(sector AS VARCHAR), COUNT(*)
FROM dim_sector WHERE sector IS NOT NULL GROUP BY sector HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_industry' AS table_name, 'industrykey' AS column_name, 'null key' AS problem,
       CAST(NULL AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM dim_industry WHERE industrykey IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'dim_industry', 'industrykey', 'repeated key', CAST(industrykey AS VARCHAR), COUNT(*)
FROM dim_industry WHERE industrykey IS NOT NULL GROUP BY industrykey HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_industry', 'industry', 'repeated label', CAST(industry AS VARCHAR), COUNT(*)
FROM dim_industry WHERE industry IS NOT NULL GROUP BY industry HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_education' AS table_name, 'educationkey' AS column_name, 'null key' AS problem,
       CAST(NULL AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM dim_education WHERE educationkey IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'dim_education', 'educationkey', 'repeated key', CAST(educationkey AS VARCHAR), COUNT(*)
FROM dim_education WHERE educationkey IS NOT NULL GROUP BY educationkey HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_education', 'education', 'repeated label', CAST(education AS VARCHAR), COUNT(*)
FROM dim_education WHERE education IS NOT NULL GROUP BY education HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_experience' AS table_name, 'experiencekey' AS column_name, 'null key' AS problem,
       CAST(NULL AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM dim_experience WHERE experiencekey IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'dim_experience', 'experiencekey', 'repeated key', CAST(experiencekey AS VARCHAR), COUNT(*)
FROM dim_experience WHERE experiencekey IS NOT NULL GROUP BY experiencekey HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_experience', 'experience', 'repeated label', CAST(experience AS VARCHAR), COUNT(*)
FROM dim_experience WHERE experience IS NOT NULL GROUP BY experience HAVING COUNT(*) > 1
