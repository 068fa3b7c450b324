"""Output schema contracts for the built-in jobs."""

from pyspark.sql import DataFrame

RESULT_COLUMNS = {
    "attach_latest_scores": """passenger_id bigint, ticket string, score_id bigint, scorer string,
        positive_probability double, entry_count bigint""",
    "auc_by_segment": "field_name string, segment string, positives bigint, negatives bigint, auc double",
    "bag_flatten": "bag_id bigint, entry_no int, width int, indices array<int>, vals array<float>",
    "bag_margins_routed": "bag_id bigint, task string, arrayed_margins array<array<double>>",
    "bag_pooled_class": "bag_id bigint, scored int, skipped int, p0 double, p1 double, p2 double, prediction int",
    "bag_scores": "bag_id bigint, plot_id bigint, arrayed_output array<array<float>>",
    "best_split_per_feature": "feature_no int, threshold double, missing_left boolean, gain double, left_rows bigint",
    "best_threshold": "scorer string, threshold double, f1 double, flagged bigint, true_positives bigint",
    "boosted_stumps_binary": """round_no int, feature_no int, threshold double, missing_left boolean, gain double,
        left_value double, right_value double""",
    "boosted_trees_multiclass": "flower_id bigint, class_index int, p0 double, p1 double, p2 double",
    "calibration_bins": """scorer string, bin_no int, entry_count bigint, mean_probability double, positive_rate double,
        brier double""",
    "category_dictionaries": "field_name string, label_text string, label_index bigint, row_count bigint",
    "chain_column_check": "stage_id bigint, column_name string, problem string, chain_id bigint",
    "confusion_matrix": """true_class int, predicted_class int, flower_count bigint, share_of_true double,
        share_of_predicted double""",
    "cross_validation": "passenger_id bigint, survived double, fold_no int, probability double, fold_auc double",
    "ensemble_save_reload": """ensemble_name string, round_no int, class_no int, route string, task string,
        base_margin double, feature_no int, threshold float, missing_left boolean, leaf_value double""",
    "fare_errors": "pclass bigint, passenger_count bigint, mean_error double, mae double, rmse double, r2 double",
    "fare_scores": "passenger_id bigint, prediction double",
    "feature_cut_points": "feature_name string, cut_no int, cut_value double, value_count bigint",
    "feature_importance": """ensemble_id bigint, feature_no int, split_count bigint, total_gain double,
        total_cover double, gain_share double""",
    "flower_chain_fit_save": """stage_no int, kind string, uid string, input_cols array<string>, output_col string,
        label_list array<string>, tree_count int""",
    "flower_chain_score_reload": """species string, class_index int, features array<double>,
        probabilities array<double>, prediction int, reload_gap double""",
    "flower_csv_load": """sepal_length double, sepal_width double, petal_length double, petal_width double,
        species string, malformed boolean""",
    "flower_examples": "features array<double>, class_index int",
    "flower_holdout_bag_scores": """sepal_length double, sepal_width double, petal_length double, petal_width double,
        species string, class_index int, held_out boolean, array_features array<array<double>>,
        arrayed_output array<array<float>>""",
    "flower_scores": "flower_id bigint, p0 double, p1 double, p2 double, prediction int, predicted_species string",
    "flower_scores_upsert": """flower_id bigint, ensemble_name string, prediction int, probability double,
        previous_prediction int""",
    "flower_threshold_classes": "flower_id bigint, prediction int, plain_prediction int",
    "flower_train_checkpoint_save": """sepal_length double, sepal_width double, petal_length double, petal_width double,
        class_index int, p0 double, p1 double, p2 double, prediction int""",
    "flower_train_resume": "round_no int, run_no int, row_count bigint, log_loss double",
    "flower_train_score": """sepal_length double, sepal_width double, petal_length double, petal_width double,
        class_index int, p0 double, p1 double, p2 double, prediction int""",
    "flower_training_table": "flower_id bigint, status string, features array<double>, class_index int",
    "leaf_assignments": "passenger_id bigint, round_no int, node_no int, leaf_value double",
    "leaf_refresh": "round_no int, node_no int, row_count bigint, cover double, leaf_value double",
    "legacy_chain_migrate": """sepal_length double, sepal_width double, petal_length double, petal_width double,
        species string, species_index int, margin double, probability double, prediction int""",
    "legacy_model_settings": """stage_id bigint, kind string, readable boolean, features_col string, label_col string,
        prediction_col string, raw_prediction_col string, thresholds array<double>, num_classes int""",
    "loss_by_round": "round_no int, flower_count bigint, log_loss double, error_count bigint",
    "mixed_chain_migrate": """passenger_id bigint, age_band int, features array<double>, probability double,
        prediction int, outcome string""",
    "model_comparison": """main_class int, next_class int, flower_count bigint, labelled_count bigint,
        main_right bigint, next_right bigint, mean_gap double""",
    "model_store_migrate": "chain_id bigint, status string, stage_count int, stage_uids array<string>",
    "parameter_search": """max_depth int, rate_percent int, flower_count bigint, valid_count bigint, train_loss double,
        valid_loss double, best boolean""",
    "partial_dependence": "pclass bigint, set_age int, passenger_count bigint, mean_probability double",
    "passenger_csv_load": """passenger_id bigint, survived double, pclass bigint, full_name string, sex string,
        age double, sib_sp bigint, par_ch bigint, ticket string, fare double, cabin string, embarked string""",
    "passenger_csv_types": "file_name string, field_no int, inferred_type string, value_count bigint",
    "passenger_incomplete_report": """column_name string, missing_rows bigint, sole_cause_rows bigint,
        complete_rows bigint, total_rows bigint""",
    "passenger_scores": "passenger_id bigint, raw_prediction array<double>, probability array<double>, prediction int",
    "passenger_split": "passenger_id bigint, side string",
    "passenger_train_evaluate": """passenger_id bigint, survived double, held_out boolean, raw double,
        probability double, prediction int, auc double""",
    "passenger_training_table": "passenger_id bigint, survived double, features array<double>",
    "passenger_vector_scores": """passenger_id bigint, raw double, probability double,
        arrayed_output array<array<float>>""",
    "permutation_importance": "feature_name string, base_accuracy double, shuffled_accuracy double, importance double",
    "plot_day_bag_pages": """plot_id bigint, measured_on date, page_no bigint, flower_ids array<bigint>,
        arrayed_output array<array<float>>""",
    "plot_day_bags": "plot_id bigint, measured_on date, flower_ids array<bigint>, arrayed_output array<array<float>>",
    "precision_recall_area": "scorer string, positive_share double, area double",
    "raw_margin_column": "score_id bigint, raw double, positive_probability double",
    "regularized_tree": "node_no int, feature_no int, threshold double, gain double, cover double, leaf_value double",
    "roc_auc": "scorer string, positives bigint, negatives bigint, auc double",
    "roc_auc_approx": "positives bigint, negatives bigint, auc double",
    "roc_auc_interval": "scorer string, auc double, std_error double, auc_low double, auc_high double",
    "roc_curve": """scorer string, point_no bigint, threshold double, true_positives bigint, false_positives bigint,
        tpr double, fpr double""",
    "saved_chain_retrain": """passenger_id bigint, survived double, num_round int, max_depth int, eta double,
        l2_penalty double, min_child_weight double, subsample double, saved_probability double,
        retrained_probability double""",
    "saved_folder_catalog": """chain_name string, folder string, uid string, listed_position int, folder_position int,
        stage_class string, status string""",
    "saved_folder_migrate": """chain_name string, status string, stage_no int, uid string, input_cols array<string>,
        output_col string, label_list array<string>, surrogate double, thresholds array<double>, num_classes int,
        node_count bigint""",
    "saved_stages_apply": "passenger_id bigint, features array<double>",
    "shapley_contributions": "flower_id bigint, bias double, c0 double, c1 double, c2 double, c3 double, margin double",
    "sparse_zero_effect": "absent_slots int, class_if_missing int, class_if_zero int, vector_count bigint",
    "stage_catalog": """chain_id bigint, uid string, listed_position int, folder_position int, stage_class string,
        status string""",
    "stream_bag_scores": "bag_id bigint, ensemble_id bigint, arrayed_output array<array<float>>",
    "stream_csv_scores": "passenger_id bigint, probability double, prediction int",
    "stream_daily_quality": "scorer string, scored_on date, entry_count bigint, accuracy double, log_loss double",
    "stream_hourly_classes": """measured_on date, hour_no int, prediction int, flower_count bigint,
        incomplete_count bigint, mean_probability double""",
    "stream_latest_scores": "passenger_id bigint, scorer string, score_id bigint, positive_probability double",
    "stream_model_refresh": """flower_id bigint, class_index int, model_version bigint, model_rounds int,
        prediction int, probability double""",
    "top_scored_passengers": "passenger_id bigint, embarked string, place int, probability double",
    "train_class_weighted": "passenger_id bigint, survived double, probability double, prediction int",
    "train_continued": """passenger_id bigint, survived double, old_margin double, added_margin double,
        new_margin double""",
    "train_early_stopping": "round_no int, passenger_count bigint, train_loss double, valid_loss double, kept boolean",
    "train_fare_regressor": "passenger_id bigint, fare double, held_out boolean, prediction double",
    "train_from_saved_params": """round_no int, node_no int, feature_no int, threshold float, missing_left boolean,
        left_no int, right_no int, leaf_value double, gain double, cover double""",
    "train_missing_sentinel": """flower_id bigint, class_index int, missing_count int, p0 double, p1 double, p2 double,
        prediction int""",
    "train_per_port": "passenger_id bigint, embarked string, survived double, has_model boolean, probability double",
    "train_subsampled": """round_no int, row_count bigint, sampled_rows bigint, offered_slots array<int>,
        used_slots array<int>, auc double""",
    "train_wide_vectors": "vec_id bigint, label int, probabilities array<double>, prediction int",
    "unlabelled_passenger_indexes": """passenger_id bigint, sex_index bigint, ticket_index bigint, cabin_index bigint,
        embarked_index bigint""",
    "unseen_category_rates": """field_name string, null_rows bigint, unseen_rows bigint, unseen_labels bigint,
        unused_labels bigint, bucket_share double""",
    "unsupported_settings": "stage_id bigint, setting string, chain_id bigint",
}


def assert_result_schema(job_name: str, result_df: DataFrame) -> DataFrame:
    assert result_df.dtypes == [
        tuple(column.split()) for column in RESULT_COLUMNS[job_name].split(",")
    ]
    return result_df
