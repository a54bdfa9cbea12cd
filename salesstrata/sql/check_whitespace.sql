SELECT * FROM crm_cust_info
WHERE starts_with(cst_key, ' ') OR starts_with(cst_firstname, ' ') OR starts_with(cst_lastname, ' ')
