-- Rain in inches of every reading.
-- key: reading_id
SELECT reading_id, rainfall_mm*0.0393700787 AS rainfall_inch, rainfall_mm_accumulated_since_boot*0.0393700787 AS rainfall_inch_accumulated_since_boot FROM readings
