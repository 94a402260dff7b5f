-- One staging row per (area, measured_at): latest load, then most measures, then greatest values.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY area, measured_at
        ORDER BY created_at DESC, ((CASE WHEN Biomass___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Fossil_Brown_coal_Lignite___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Fossil_Gas___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Fossil_Hard_coal___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Fossil_Oil___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Geothermal___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Hydro_Pumped_Storage___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Hydro_Pumped_Storage___Actual_Consumption IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Hydro_Run_of_river_and_poundage___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Hydro_Water_Reservoir___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Nuclear___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Other___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Other_renewable___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Solar___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Waste___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Wind_Offshore___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN Wind_Onshore___Actual_Aggregated IS NOT NULL THEN 1 ELSE 0 END)) DESC, Biomass___Actual_Aggregated DESC NULLS LAST, Fossil_Brown_coal_Lignite___Actual_Aggregated DESC NULLS LAST, Fossil_Gas___Actual_Aggregated DESC NULLS LAST, Fossil_Hard_coal___Actual_Aggregated DESC NULLS LAST, Fossil_Oil___Actual_Aggregated DESC NULLS LAST, Geothermal___Actual_Aggregated DESC NULLS LAST, Hydro_Pumped_Storage___Actual_Aggregated DESC NULLS LAST, Hydro_Pumped_Storage___Actual_Consumption DESC NULLS LAST, Hydro_Run_of_river_and_poundage___Actual_Aggregated DESC NULLS LAST, Hydro_Water_Reservoir___Actual_Aggregated DESC NULLS LAST, Nuclear___Actual_Aggregated DESC NULLS LAST, Other___Actual_Aggregated DESC NULLS LAST, Other_renewable___Actual_Aggregated DESC NULLS LAST, Solar___Actual_Aggregated DESC NULLS LAST, Waste___Actual_Aggregated DESC NULLS LAST, Wind_Offshore___Actual_Aggregated DESC NULLS LAST, Wind_Onshore___Actual_Aggregated DESC NULLS LAST) AS rn
    FROM generation_staging
)
SELECT area, measured_at, created_at, Biomass___Actual_Aggregated, Fossil_Brown_coal_Lignite___Actual_Aggregated, Fossil_Gas___Actual_Aggregated, Fossil_Hard_coal___Actual_Aggregated, Fossil_Oil___Actual_Aggregated, Geothermal___Actual_Aggregated, Hydro_Pumped_Storage___Actual_Aggregated, Hydro_Pumped_Storage___Actual_Consumption, Hydro_Run_of_river_and_poundage___Actual_Aggregated, Hydro_Water_Reservoir___Actual_Aggregated, Nuclear___Actual_Aggregated, Other___Actual_Aggregated, Other_renewable___Actual_Aggregated, Solar___Actual_Aggregated, Waste___Actual_Aggregated, Wind_Offshore___Actual_Aggregated, Wind_Onshore___Actual_Aggregated
FROM ranked WHERE rn = 1
