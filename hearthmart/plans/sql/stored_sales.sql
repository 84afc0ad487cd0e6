SELECT region, period_end, property_type,
       if(isnan(COLUMNS(* EXCLUDE (region, period_end, property_type, received_at))), NULL,
          COLUMNS(* EXCLUDE (region, period_end, property_type, received_at))),
       make_timestamp(epoch_us(received_at)) AS received_at
FROM zip_sales
