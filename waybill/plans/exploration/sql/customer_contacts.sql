SELECT customer_id AS account, customer_name AS company, contact_name AS contact, email, phone
FROM customers
