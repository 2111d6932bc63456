SELECT * FROM bar_feed WHERE trade_date BETWEEN DATE '2009-01-01' AND DATE '2018-12-31'
