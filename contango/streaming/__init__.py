"""Tables kept current from streams: intraday bars from prints, daily prices from quotes."""
