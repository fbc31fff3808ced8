from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from hourcast.models import network
from hourcast.models.shard import Leg, Shard
from hourcast.models.training import embedding_size
from tests.support.brute_force import network_output


@pytest.fixture
def problem():
    """Weights large enough to saturate some gates, and a block of five windows."""
    random = np.random.default_rng(1)
    weights = random.normal(0.02, 0.5, len(network.initial_weights(13, 0)))
    return weights, random.normal(size=(4, 13, 5)), random.normal(size=5)


def slope(loss, values, direction, step=1e-6):
    return (loss(values + step * direction) - loss(values - step * direction)) / (
        2 * step
    )


def test_output_follows_the_formula(problem):
    weights, block, _ = problem
    expected = network_output(network.named_weights(weights), block.transpose(2, 0, 1))
    np.testing.assert_allclose(network.predict(weights, block), expected, atol=1e-12)


@pytest.mark.parametrize("dropout", [False, True])
def test_gradients_match_finite_differences(problem, dropout):
    weights, block, targets = problem
    keep = (
        (np.random.default_rng(2).random((network.UNITS, 5)) > 0.3) / 0.7
        if dropout
        else 1.0
    )
    _, by_weight, by_input = network.squared_error_gradient(
        weights, block, targets, keep
    )

    def weight_loss(values):
        return network.squared_error_gradient(values, block, targets, keep)[0]

    def input_loss(shift):
        return network.squared_error_gradient(
            weights, block + shift.reshape(13, 5), targets, keep
        )[0]

    np.testing.assert_allclose(
        by_weight,
        [slope(weight_loss, weights, d) for d in np.eye(len(weights))],
        atol=1e-6,
    )
    np.testing.assert_allclose(
        by_input.ravel(),
        [slope(input_loss, np.zeros(65), d) for d in np.eye(65)],
        atol=1e-6,
    )


def test_reported_error_is_that_of_the_outputs(problem):
    weights, block, targets = problem
    error = network.squared_error_gradient(weights, block, targets)[0]
    assert error == pytest.approx(
        np.square(network.predict(weights, block) - targets).sum()
    )


def test_shards_share_their_passes_and_each_learns_what_it_would_alone():
    random = np.random.default_rng(4)

    def shard_of(size):
        calendars, counts, targets = (
            random.standard_normal(n, np.float32) for n in ((7, 10, 6), (size, 6), size)
        )
        places = np.arange(size)
        return Shard(
            np.arange(3), places % 3, calendars, places % 7, counts, targets, places
        ).to_bytes()

    sizes = [33, 48, 5, 40, 33, 48, 17]
    packed = pa.table(
        {"shard": range(len(sizes)), "packed": list(map(shard_of, sizes))}
    )
    nothing = packed.select(["shard"]).slice(0, 0)
    shared = network.Adam.starting_at(
        network.initial_weights(14, 0).astype(np.float32)
    ).state
    leg = Leg(
        shared,
        steps_done=0,
        epoch=0,
        batches=range(3),
        batch_size=16,
        learning_rate=0.01,
        seed=0,
    )

    alone = pa.concat_tables(
        leg.run(packed.slice(shard, 1), nothing) for shard in range(len(sizes))
    )
    passes = mock.create_autospec(
        network.Workspace.gradients, side_effect=network.Workspace.gradients
    )
    with mock.patch.object(network.Workspace, "gradients", passes):
        assert leg.run(packed, nothing).equals(alone)
    assert alone["windows"].drop_null().to_pylist() == sizes
    shards_and_windows = [call.args[2].shape for call in passes.call_args_list]
    assert shards_and_windows == [
        (6, 16),
        (1, 5),
        (5, 16),
        (1, 1),
        (2, 16),
        (1, 8),
        (1, 1),
        (1, 1),
    ]


def test_initial_weights():
    weights = network.initial_weights(15, seed=3)
    named = network.named_weights(weights)
    assert len(weights) == 1536 + 136 + 9
    np.testing.assert_allclose(
        named["gru_recurrent"] @ named["gru_recurrent"].T, np.eye(16), atol=1e-12
    )
    assert not named["gru_bias"].any() and named["dense_bias"].any()


def test_first_adam_update_moves_by_the_rate_against_the_gradient():
    optimiser = network.Adam.starting_at(np.zeros(3))
    optimiser.update(np.array([5.0, -0.2, 0.0]), step=1, rate=0.01)
    np.testing.assert_allclose(optimiser.values, [-0.01, 0.01, 0], atol=1e-8)


@pytest.mark.parametrize(
    ("areas", "width"), [(0, 3), (14, 3), (15, 4), (77, 4), (79, 4), (80, 5)]
)
def test_embedding_size(areas, width):
    assert embedding_size(areas) == width
