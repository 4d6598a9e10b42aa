WITH errors AS (
    SELECT unnest([if(payment_type = 1, 'card', 'cash'), 'all']) AS segment, total_amount,
           total_amount - list_sum([if(NOT isnan(part), part, 0) FOR part IN
               [fare_amount, extra, mta_tax, tolls_amount, congestion_surcharge, airport_fee]]) AS miss
    FROM training
)
SELECT segment, count(*) AS slice_rows, avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(mse) AS rmse,
       1 - mse / nullif(var_pop(total_amount), 0) AS r2,
       1 - var_pop(miss) / nullif(var_pop(total_amount), 0) AS explained_variance
FROM errors
GROUP BY segment
