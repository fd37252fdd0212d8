SELECT count(*) AS value FROM ticks HAVING count(*) > 0
