SELECT PK, "begin", "end", Lden, LAeq FROM noise_readings
