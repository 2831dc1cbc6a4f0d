SELECT * FROM scrapes
