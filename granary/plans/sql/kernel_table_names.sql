-- Kernel rows under database names, the label as target.
SELECT sample_id, area, perimeter, compactness, kernel_length, kernel_width, asymmetry_coeff, kernel_groove, variety AS target
FROM seed_kernels
