WITH e AS (SELECT CAST(count(*) AS BIGINT) AS exits FROM (SELECT DISTINCT * FROM stock_movements) WHERE kind = 'out'),
     l AS (SELECT CAST(count(*) AS BIGINT) AS lines FROM (SELECT DISTINCT * FROM order_lines))
SELECT exits, lines, exits = lines AS matches FROM e, l
