"""Book catalogue pipeline that turns scraped shop pages into stored, searchable book records."""
