SELECT * FROM measured_history WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL AND positive_amount > 0
