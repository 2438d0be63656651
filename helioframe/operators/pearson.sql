-- A scalar subquery over the lists xs and ys: Pearson's coefficient of their complete pairs, null if undefined.
SELECT
    CASE WHEN min(x) < max(x) AND min(y) < max(y) AND bool_and(isfinite(x) AND isfinite(y))
        THEN corr(x, y) FILTER (isfinite(x) AND isfinite(y))
    END
FROM (SELECT unnest(xs) AS x, unnest(ys) AS y)
WHERE x IS NOT NULL AND y IS NOT NULL
