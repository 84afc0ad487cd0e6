SELECT pos, file_id, month_date_yyyymm, postal_code,
       if(isnan(COLUMNS(* EXCLUDE (pos, file_id, month_date_yyyymm, postal_code, received_at))), NULL,
          COLUMNS(* EXCLUDE (pos, file_id, month_date_yyyymm, postal_code, received_at))),
       make_timestamp(epoch_us(received_at)) AS received_at
FROM listings
