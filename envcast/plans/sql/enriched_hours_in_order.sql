SELECT row_number() OVER (ORDER BY location_id NULLS FIRST, date NULLS FIRST, run_id NULLS FIRST, temperature_2m NULLS FIRST, relative_humidity_2m NULLS FIRST, precipitation_probability NULLS FIRST, precipitation NULLS FIRST, wind_speed_10m NULLS FIRST, soil_temperature_0cm NULLS FIRST, soil_moisture_0_to_1cm NULLS FIRST, pm10 NULLS FIRST, pm2_5 NULLS FIRST, carbon_monoxide NULLS FIRST, ozone NULLS FIRST, nitrogen_dioxide NULLS FIRST, sulphur_dioxide NULLS FIRST, us_aqi NULLS FIRST, us_aqi_pm2_5 NULLS FIRST, us_aqi_pm10 NULLS FIRST, us_aqi_nitrogen_dioxide NULLS FIRST, us_aqi_carbon_monoxide NULLS FIRST, us_aqi_ozone NULLS FIRST, us_aqi_sulphur_dioxide NULLS FIRST, grass_pollen NULLS FIRST, ragweed_pollen NULLS FIRST, olive_pollen NULLS FIRST, mugwort_pollen NULLS FIRST, birch_pollen NULLS FIRST, alder_pollen NULLS FIRST, planting_readiness NULLS FIRST, allergy_risk NULLS FIRST, high_wind_flag NULLS FIRST, rain_expected_flag NULLS FIRST, soil_too_wet_flag NULLS FIRST, poor_air_quality_flag NULLS FIRST, high_pollen_flag NULLS FIRST, heat_stress_flag NULLS FIRST, respiratory_risk_flag NULLS FIRST, best_overall_day_flag NULLS FIRST) AS position, *
FROM {enriched_hours}
