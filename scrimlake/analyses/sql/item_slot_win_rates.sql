SELECT * FROM slot_rates
