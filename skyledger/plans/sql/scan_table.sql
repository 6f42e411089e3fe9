SELECT * FROM reservation ORDER BY 1
