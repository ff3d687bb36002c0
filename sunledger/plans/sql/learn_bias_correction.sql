-- uses: errors
WITH cases AS (
    SELECT model, year(created)::INT AS fold_year, generation_mw AS x, observed AS y FROM errors
    WHERE created IS NOT NULL AND generation_mw > 0 AND observed IS NOT NULL
), fits AS (
    SELECT f.model, f.fold_year, count(x) AS n_train,
           if(count(DISTINCT x) > 1, regr_intercept(y, x), 0) AS intercept,
           if(count(DISTINCT x) > 1, regr_slope(y, x), 1) AS slope
    FROM (SELECT DISTINCT model, fold_year FROM cases) f
    LEFT JOIN cases c ON c.model = f.model AND c.fold_year <> f.fold_year
    GROUP BY f.model, f.fold_year
)
SELECT model, fold_year, n_train, count(*) AS n_test, intercept, slope,
       avg(abs(x - y)) AS mae_before,
       avg(abs(greatest(intercept + slope * x, 0) - y)) AS mae_after
FROM cases JOIN fits USING (model, fold_year) GROUP BY model, fold_year, n_train, intercept, slope
