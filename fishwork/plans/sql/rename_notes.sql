-- Work-plan comment of each template species name that is a rename target.
SELECT * FROM (VALUES
  ('ICCAT', 'Makaira nigricans (or mazara)', 'Identified by "Makaira nigricans" in our national database'),
  ('IOTC', 'Makaira nigricans (or mazara)', 'Identified by "Makaira nigricans" in our national database'),
  ('ICCAT', 'Carcharhinus spp.', 'Identified by "Carcharhinidae" in our national database'),
  ('IOTC', 'Carcharhinus spp.', 'Identified by "Carcharhinidae" in our national database'),
  ('IOTC', 'Carcharhinus falciformes', 'Identified by "Carcharhinus falciformis" in our national database'),
  ('ICCAT', 'Mobula spp.', 'Identified by "Mobulidae" in our national database')
) AS t(rfmo, species, note)
