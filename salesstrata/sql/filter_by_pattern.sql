SELECT cid, bdate, gen FROM silver_demographics WHERE contains(lower(cid), lower('AW000110'))
