SELECT * FROM conditions WHERE date_time BETWEEN '2017-01-01 00:00:00' AND '2017-12-31 23:59:59'
