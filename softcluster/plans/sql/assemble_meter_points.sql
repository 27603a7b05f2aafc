SELECT reading_id, device_id, read_at,
  [coalesce(voltage, 0.0), coalesce(current_a, 0.0), coalesce(power_kw, 0.0), coalesce(temp_c, 0.0),
   coalesce(vibration_mm_s, 0.0)]::DOUBLE[] AS features
FROM meter_readings
QUALIFY row_number() OVER (
  PARTITION BY reading_id
  ORDER BY received_at, voltage NULLS FIRST, current_a NULLS FIRST, power_kw NULLS FIRST, temp_c NULLS FIRST,
    vibration_mm_s NULLS FIRST, device_id, site NULLS FIRST, read_at
) = 1
