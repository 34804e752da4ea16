SELECT scenario_id,
    CAST(coalesce(habit, 0) AS DOUBLE) / 100 AS habit, CAST(coalesce(frequency, 0) AS DOUBLE) AS frequency,
    CAST(coalesce(health, 0) AS DOUBLE) / 100 AS health, CAST(coalesce(time, 0) AS DOUBLE) / 100 AS time,
    coalesce(veg, false) AS veg_diet, coalesce(gf, false) AS gf, coalesce(xlac, false) AS xlac,
    coalesce(jon, false) AS jon
FROM (SELECT DISTINCT * FROM scenarios)
