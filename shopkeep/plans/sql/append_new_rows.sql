SELECT DISTINCT * FROM stock_movements
