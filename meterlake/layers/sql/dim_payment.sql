SELECT * FROM payment_lookup
