SELECT session_id, step,
       CAST(device = 'desktop' AS INTEGER) AS desktop,
       CAST(device = 'mobile' AS INTEGER) AS mobile,
       CAST(coalesce(contains(current_filters, 'Sort by Price'), false) AS INTEGER) AS cf_sbp,
       CAST(coalesce(contains(current_filters, 'Sort By Distance'), false) AS INTEGER) AS cf_sbd,
       CAST(coalesce(contains(current_filters, 'Sort By Rating'), false) AS INTEGER) AS cf_sbr,
       CAST(coalesce(contains(current_filters, 'Focus on Distance'), false) AS INTEGER) AS cf_fod,
       CAST(coalesce(contains(current_filters, 'Focus on Rating'), false) AS INTEGER) AS cf_fsr,
       CAST(coalesce(contains(current_filters, 'Best Value'), false) AS INTEGER) AS cf_bev
FROM targets
