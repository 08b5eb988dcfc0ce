"""ML jobs on the book of agreements: renewals, prices, segments, sectors, offers and forecasts."""
