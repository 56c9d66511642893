-- Feature rows and label rows of the kernels, stacked.
SELECT 'features' AS side, sample_id, [area, perimeter, compactness, kernel_length, kernel_width, asymmetry_coeff, kernel_groove] AS measures, NULL::INTEGER AS label FROM seed_kernels
UNION ALL
SELECT 'label' AS side, sample_id, NULL::DOUBLE[] AS measures, variety AS label FROM seed_kernels
