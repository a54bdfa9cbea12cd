SELECT * FROM erp_px_cat_g1v2
WHERE starts_with(cat, ' ') OR starts_with(subcat, ' ') OR starts_with(maintenance, ' ')
