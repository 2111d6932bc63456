SELECT ticker, trade_date, received_at, rule FROM (
  SELECT ticker, trade_date, received_at, 'low_above_high' AS rule FROM bar_feed WHERE low > high
  UNION ALL SELECT ticker, trade_date, received_at, 'open_outside_range' FROM bar_feed WHERE open < low OR open > high
  UNION ALL SELECT ticker, trade_date, received_at, 'close_outside_range' FROM bar_feed WHERE close < low OR close > high
  UNION ALL SELECT ticker, trade_date, received_at, 'non_positive_price' FROM bar_feed WHERE open <= 0 OR close <= 0 OR low <= 0 OR high <= 0
  UNION ALL SELECT ticker, trade_date, received_at, 'negative_volume' FROM bar_feed WHERE volume < 0
)
