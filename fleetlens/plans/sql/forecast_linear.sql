-- Straight-line forecasts with a residual interval.
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
s AS (SELECT CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS ds, component, CAST(count(*) AS DOUBLE) AS y FROM f GROUP BY ALL),
t AS (SELECT *, (year(ds) * 12 + month(ds)) - min(year(ds) * 12 + month(ds)) OVER (PARTITION BY component) AS x
      FROM s WHERE ds IS NOT NULL AND component IS NOT NULL),
fit AS (SELECT component, count(*) AS n, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, max(x) AS x_last,
               max(ds) AS ds_last, avg(y) AS historical_mean
        FROM t GROUP BY component HAVING count(*) >= 6),
sd AS (SELECT fit.component, sqrt(sum((t.y - (fit.a + fit.b * t.x)) ^ 2) / (fit.n - 2)) AS s
       FROM t JOIN fit ON t.component = fit.component GROUP BY fit.component, fit.n),
fc AS (SELECT CAST(fit.ds_last + to_months(k) AS DATE) AS ds, fit.component, fit.a + fit.b * (fit.x_last + k) AS yhat,
              sd.s, fit.historical_mean
       FROM fit JOIN sd ON fit.component = sd.component, (SELECT unnest([1, 2, 3]) AS k))
SELECT ds, component, yhat, yhat - 1.2816 * s AS yhat_lower, yhat + 1.2816 * s AS yhat_upper, CAST(NULL AS DOUBLE) AS actual_y FROM fc
