SELECT * FROM bar_feed WHERE trade_date IS NULL OR open IS NULL OR close IS NULL OR low IS NULL OR high IS NULL OR volume IS NULL
