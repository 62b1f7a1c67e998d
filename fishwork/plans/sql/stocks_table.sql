-- uses: renamed_catches, eu_species_totals, national_share, national_average_landings, rename_notes, stock_landings, seine_target_samples, seine_bycatch_samples, seine_variable_counts, longline_samples, longline_catch_profiles, longline_variable_counts, sample_counts, filled_sample_counts, variable_means, covered_at_sea, port_length_samples, port_length_totals, covered_in_port, length_coverage, stock_sampling_flags
SELECT l.*, f.length_covered, f.bio_selected
FROM stock_landings l
JOIN stock_sampling_flags f ON f.template_row = l.template_row
