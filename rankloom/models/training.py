"""Training loop with validation, checkpointing and early stopping."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from rankloom.models.feed_forward import FeedForwardTrainer, Model
from rankloom.models.fitting import Trainer
from rankloom.operators.monitor import Metrics, MetricMonitor
from rankloom.storage import Location

log = logging.getLogger(__name__)

# After an epoch without improvement, the learning rate is divided by this, down to the minimum.
LR_DECAY_DIVISOR = 10
MIN_LEARNING_RATE = 1e-6


@dataclass(frozen=True)
class EpochResult:
    number: int
    learning_rate: float
    metrics: Metrics
    monitor: float
    improved: bool


def train_epochs(
    trainer: Trainer | FeedForwardTrainer,
    validate: Callable[[Model], Metrics] | None,
    monitor: MetricMonitor,
    checkpoint_dir: Location,
) -> tuple[Location, list[EpochResult]]:
    """Train with early stopping and return the best checkpoint path and the per-epoch results.

    Every epoch that improves the monitored metric saves a checkpoint in `checkpoint_dir`. Without
    validation, the last epoch is treated as the best.
    """
    settings = trainer.settings
    learning_rate = settings.learning_rate
    best_value = None
    best_checkpoint = None
    n_bad_epochs = 0
    history: list[EpochResult] = []
    for epoch in range(1, settings.epochs + 1):
        model = trainer.epoch(learning_rate)
        checkpoint = checkpoint_dir / f"epoch-{epoch:04d}"
        metrics = validate(model) if validate else {}
        value = monitor.value(metrics)
        improved = not validate or monitor.improves(value, best_value)
        history.append(EpochResult(epoch, learning_rate, metrics, value, improved))
        log.info("%s %s", settings.model, history[-1])
        if improved or not settings.save_best_only:
            model.save(checkpoint)
        if improved:
            best_value = value
            best_checkpoint = checkpoint
            n_bad_epochs = 0
            continue
        n_bad_epochs += 1
        if n_bad_epochs >= settings.early_stop_patience:
            break
        if settings.reduce_lr_on_plateau:
            learning_rate = max(learning_rate / LR_DECAY_DIVISOR, MIN_LEARNING_RATE)
    return best_checkpoint, history
