SELECT min("begin") AS min_begin, max("end") AS max_end FROM traffic_readings
